-- Daily performance per account and campaign with click-through rate and
-- cost per click, stated in DuckDB SQL over ad_reports.  Fact rows sharing a
-- non-NULL pkey count once (smallest source file first); NULL keys all count.
WITH rows AS (
    SELECT
        sourcefile, personid, accountid, adid, json_payload,
        json_extract_string(json_payload, '$.campaign.id') AS campaignid,
        regexp_extract(json_extract_string(json_payload, '$.adGroup.baseAdGroup'), '([^/]*)$', 1) AS adgroupid,
        CAST(json_extract(json_payload, '$.metrics.interactionEventTypes') AS VARCHAR) AS interactioneventtypes,
        json_extract_string(json_payload, '$.segments.date') AS date,
        json_extract_string(json_payload, '$.segments.device') AS device,
        json_extract_string(json_payload, '$.segments.adNetworkType') AS adnetworktype
    FROM ad_reports
    WHERE json_payload NOT LIKE '%no data%'
),
fact AS (
SELECT
    md5(date || personid || accountid || adid || device || adnetworktype) AS pkey,
    sourcefile, personid, accountid, campaignid, adgroupid, interactioneventtypes, date, device,
    adnetworktype, adid,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.impressions') AS BIGINT)) AS BIGINT) AS impressions,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.clicks') AS BIGINT)) AS BIGINT) AS clicks,
    sum(CAST(json_extract_string(json_payload, '$.metrics.costMicros') AS DOUBLE)) / 1000000 AS cost,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.topImpressionPercentage') AS REAL)) AS REAL) AS topimpressionpercentage,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.videoviews') AS DOUBLE)) AS DOUBLE) AS videoviews,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.viewThroughConversions') AS DOUBLE)) AS DOUBLE) AS viewthroughconversion,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.conversionsValue') AS DOUBLE)) AS DOUBLE) AS conversionsvalue,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.conversions') AS DOUBLE)) AS DOUBLE) AS conversions,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.currentModelAttributedConversion') AS DOUBLE)) AS DOUBLE) AS currentmodelattributedconversions,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.currentModelAttributedConversionValue') AS DOUBLE)) AS DOUBLE) AS currentmodelattributedconversionsvalue,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.engagements') AS DOUBLE)) AS DOUBLE) AS engagements,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.absoluteTopImpressionPercentage') AS DOUBLE)) AS DOUBLE) AS absolutetopimpressionpercentage,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.activeViewImpressions') AS DOUBLE)) AS DOUBLE) AS activeviewimpressions,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.activeViewMeasurability') AS DOUBLE)) AS DOUBLE) AS activeviewmeasurability,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.activeViewMeasurableCostMicros') AS DOUBLE)) AS DOUBLE) AS activeviewmeasurablecostmicros,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.activeViewMeasurabieImpressions') AS DOUBLE)) AS DOUBLE) AS activeviewmeasurableimpressions,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.allConversionsValue') AS DOUBLE)) AS DOUBLE) AS allconversionsvalue,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.allConversions') AS DOUBLE)) AS DOUBLE) AS allconversions,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.gmailForwards') AS DOUBLE)) AS DOUBLE) AS gmailforwards,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.gmailSaves') AS DOUBLE)) AS DOUBLE) AS gmailsaves,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.gmailSecondaryClicks') AS DOUBLE)) AS DOUBLE) AS gmailseconfaryclicks,
    CAST(sum(CAST(json_extract_string(json_payload, '$.metrics.interactions') AS DOUBLE)) AS DOUBLE) AS interactions
FROM rows
GROUP BY sourcefile, personid, accountid, campaignid, adgroupid, interactioneventtypes, date,
         device, adnetworktype, adid
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pkey
        ORDER BY sourcefile, personid NULLS FIRST, accountid NULLS FIRST, campaignid NULLS FIRST,
                 adgroupid NULLS FIRST, interactioneventtypes NULLS FIRST, date NULLS FIRST,
                 device NULLS FIRST, adnetworktype NULLS FIRST, adid NULLS FIRST) AS rn
    FROM fact
),
once AS (
    SELECT * FROM ranked WHERE pkey IS NULL OR rn = 1
),
daily AS (
    SELECT accountid, campaignid, date,
           CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks,
           sum(cost) AS cost,
           sum(conversions) AS conversions
    FROM once
    GROUP BY accountid, campaignid, date
)
SELECT accountid, campaignid, date, impressions, clicks, cost, conversions,
       CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN cost / clicks END AS cpc
FROM daily
