"""Training-data operators on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tidewater.llm import bpe, chat, html, language, mixing, near_duplicates, search, sharding, toxicity, vectors

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    """Made-up words, the same for each seed."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_page_layout():
    page = ("<p>One<p>Two <b>bold</b><ul><li>a<li>b</ul><table><tr><th>Name<th>N<tr><td>Long name<td>1</table>"
            "<div hidden>no</div><script>'</p>'</script>3 &lt; 4")
    assert html.render(page) == "One\n\nTwo bold\n\n- a\n- b\n\nName       N\nLong name  1\n\n3 < 4"
    assert html.render(None) == html.render("") == html.render("<div>") == ""
    assert html.render("<div>" * 3000 + "deep") == "deep"


def test_hidden_elements_end_where_browsers_end_them():
    assert html.render("<head><title>x</title><h1>Hi</h1><p>text") == "Hi\n\ntext"
    assert html.render("<html><head> <meta charset=utf-8>\n<title>x</title> text <b>b</b>") == "text b"
    assert html.render("<p>a <svg width='1'/> b <math/> c <svg><style/><path d='M0'/></svg> d") == "a b c d"
    assert html.render("<p>a <svg width=1/>no</svg> b") == "a b"


def test_table_sections_keep_all_their_text():
    assert html.render("<table><thead><th>Name<th>N</thead><tbody><tr><td>a<td>1</table>") == "Name  N\na     1"
    assert html.render("<table><colgroup><col><td>a<td>b<tr><td>c</table>") == "a  b\nc"
    assert html.render("<table><tbody>x<form><tr><td>in a form</td></tr></form><tr><td>y</table>") == "x\nin a form\ny"


def test_only_display_and_visibility_hide_text():
    for style in ("backface-visibility:hidden", "content-visibility:auto", "visibility:inherit", "visibility: initial",
                  "display:none; display:block", "color:red;/* display:none */"):
        assert html.render(f"<p style='{style}'>text") == "text"
    for style in ("color:red; Visibility : hidden", "display:none !important;display:block", "visibility:collapse"):
        assert html.render(f"<p style='{style}'>text") == ""
    assert html.render("<div style='visibility:hidden'>a<b style='visibility:inherit'>b</b><i style='visibility:visible'>c") == "c"


def test_permutation_is_one_to_one():
    for total in (1, 2, 3, 100, 1000):
        assert sorted(sharding.permute(np.arange(total), total, seed=5)) == list(range(total))


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i, "old") for i in [*range(50), 7, None]], "doc_id long, shard string")
    placed = sharding.assign_shards(rows, "doc_id", shards=4).collect()
    by_shard = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)}
    assert all(slots == list(range(13)) for slots in by_shard.values())
    assert sharding.assign_shards(rows.limit(0), "doc_id").count() == 0


def test_tokens_equal_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.BytePairEncoder(path)
    texts = ["", " ", "Hello  world\n\n x", "a<|endoftext|> b", "aaaaaaaaaaaaa", "é́ 藤 \U0001f600 ²Ⅷ",
             "x\x1cy\x85  z", "don't I'LL", "ab" * 3000, words(1, 500)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    assert [ids.tolist() for ids in own.encode([None])] == [[]]


def test_mix_reaches_its_targets(spark):
    rows = [(i, "a b c", "en", source, 5) for i, source in enumerate(["x"] * 600 + ["y"] * 300 + [None] * 100)]
    docs = spark.createDataFrame([*rows, (5000, None, None, "x", None)], DOCUMENT)
    sized = docs.select("source", mixing.word_count("text").alias("size"))
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    assert targets[None] == 900 and targets["x"] == pytest.approx(700) and targets["y"] == pytest.approx(1400)
    mixed = mixing.mix_sources(docs)
    taken = {r["source"]: 3 * r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and all(taken[s] == pytest.approx(t, rel=0.15) for s, t in targets.items())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b", "x", f"own{i}", i, 2.5) for i in range(20)],
                                 "doc_id long, text string, source string, target string, copies long, source_size double")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and all(r["target"] == f"own{r['doc_id']}" and r["copies"] == r["doc_id"] for r in mixed.collect())


def test_mix_holds_few_texts_at_once(spark, tmp_path):
    spark.conf.unset("spark.sql.parquet.columnarReaderBatchSize")
    spark.createDataFrame([(i, "a b", "en", "x", 3) for i in range(9)], DOCUMENT).write.parquet(f"{tmp_path}/docs")
    assert mixing.mix_sources(spark.read.parquet(f"{tmp_path}/docs")).count() == 9
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) == 512


def test_null_roles_and_texts_are_told_apart(spark):
    # Made-up turns: a role without a text is not a text without a role.
    turns = spark.createDataFrame([(1, 0, "a", None), (2, 0, None, "a"), (3, 0, None, None)], "conv_id long, turn long, role string, text string")
    assert sorted(r["conv_id"] for r in chat.format_conversations(turns).collect()) == [1, 2, 3]


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 1), (2, None, "en", "s", 1)], DOCUMENT)
    for rows in (docs, docs.limit(0)):
        models = language.learn_languages(rows)
        assert language.keep_identified(rows, models).count() == 0
        assert {r[0] for r in rows.select(language.identified("text", models, spark)["lang_pred"]).collect()} <= {"und"}


def test_only_the_longest_log_of_a_conversation_stays(spark):
    # Made-up chat turns; log 3 repeats log 2, and log 4 says something else.
    logs = {1: ["hi"], 2: ["hi", "yes?"], 3: ["hi", "yes?"], 4: ["hi", "no"], 5: [None]}
    turns = spark.createDataFrame([(c, i, "user", text) for c, texts in logs.items() for i, text in enumerate(texts)]
                                  + [(4, 1, "user", "no")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert sorted(found) == [2, 4, 5] and found[2]["n_copies"] == 2 and found[4]["n_turns"] == 2
    assert found[2]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nyes?<|im_end|>\n"


def test_languages_are_told_apart(spark):
    english, german = "the cat and the dog went home ", "der Hund und die Katze gehen heim "
    docs = spark.createDataFrame([(i, t * 3, lang, "s", 1) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5)]
                                 + [(90, None, "en", "s", 0), (91, "12 34", None, "s", 5)], DOCUMENT)
    models = language.learn_languages(docs)
    found = {r["doc_id"]: r["f"]["lang_pred"] for r in docs.select("doc_id", language.identified("text", models, spark).alias("f")).collect()}
    assert found == {i: ["en", "de"][i % 2] for i in range(10)} | {90: "und", 91: "und"}


def test_disguised_words_are_read():
    counts = np.zeros(28 ** 3)
    for word in ["idiot", "moron", "loser"] * 50:
        n = np.concatenate([[0, 0], toxicity.letter_numbers(word), [0]])
        np.add.at(counts, (n[:-2] * 28 + n[1:-1]) * 28 + n[2:], 1)
    speller = toxicity.Speller(counts.reshape(28, 28, 28))
    assert [speller.restored(w) for w in ("1d10t", "m0r0n!", "looooser", "idiot", "42")] == ["idiot", "moron", "loser", "idiot", ""]
    model = toxicity.ToxicityModel(speller, {"idiot$": 0.9})
    assert model.score("you i d i o t") == model.score("1d10t") == 0.9 and model.score(None) == model.score("ok") == 0


def test_spaced_and_stretched_words_are_read_in_sentences():
    # Made-up insults in disguise, and clean words that look alike.
    counts = np.zeros(28 ** 3)
    for word in ["idiot", "moron", "you", "a", "go", "closer"] * 50:
        n = np.concatenate([[0, 0], toxicity.letter_numbers(word), [0]])
        np.add.at(counts, (n[:-2] * 28 + n[1:-1]) * 28 + n[2:], 1)
    model = toxicity.ToxicityModel(toxicity.Speller(counts.reshape(28, 28, 28)),
                                   {"idiot$": 0.9, "moron$": 0.9, "moro": 0.9, "ass$": 0.9, "loser$": 0.9})
    for text in ("an i d i o t.", "i d i o t, go", "a m o r o n", "y o u  i d i o t", "'i d i o t'", "(i d i o t)", "a s s",
                 "m o r o n s", "i d  i o t", "iddiioott", "morron", "asss"):
        assert model.score(text) == 0.9, text
    for text in ("c l o s e r", "as", "1 2 3 4", "a b c", "good"):
        assert model.score(text) == 0, text


def test_words_joined_by_signs_and_long_lines_of_signs():
    # Made-up insults beside clean words, and lines of signs that texts use as rules.
    counts = np.zeros(28 ** 3)
    for word in ["idiot", "you", "hello", "end"] * 50:
        n = np.concatenate([[0, 0], toxicity.letter_numbers(word), [0]])
        np.add.at(counts, (n[:-2] * 28 + n[1:-1]) * 28 + n[2:], 1)
    model = toxicity.ToxicityModel(toxicity.Speller(counts.reshape(28, 28, 28)), {"idiot$": 0.9})
    for text in ("you/idiot", "hello,idiot", "end.idiot", "a-idiot", "idiot" + "-" * 1_000_000 + "b", "i" * 1_000_000 + "diot"):
        assert model.score(text) == 0.9, text[:20]
    for text in ("a" + "-" * 1_000_000 + "b", "!" * 1_000_000 + "x", "-" * 1_000_000):
        assert model.score(text) == 0, text[:20]


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((40, 16))
    points = np.vstack([base, base + 0.08 * random.standard_normal(base.shape), base[:5]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(points)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, points[0].tolist(), None)]
    got = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(85)[:, None] % 2 == np.arange(85) % 2)
    assert [got[i]["n_links"] for i in range(85)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(200, 204))


def test_near_duplicates(spark):
    text = words(1, 300)
    near = text.replace(text.split()[150], "changed", 1)
    rows = [(1, text), (2, near), (3, text), (4, words(2, 300)), (5, None), (6, ""), (7, ""), (8, "short"), (9, "short")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENT)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}


def test_one_of_each_group_stays_whatever_the_columns(spark):
    docs = spark.createDataFrame([(1, words(1, 50), "a"), (2, words(1, 50), "b"), (3, words(2, 50), None)], "doc_id long, text string, _kept string")
    assert sorted(tuple(r)[::2] for r in near_duplicates.keep_one_of_each(docs).collect()) == [(1, "a"), (3, None)]


def test_signature_places_with_shingles_keep_their_own():
    sampler = near_duplicates.Sampler()
    found = np.random.default_rng(4).integers(0, 1 << 32, 5000, dtype=np.uint32)
    places = near_duplicates._mixed(found, 5) % np.uint64(sampler.places)
    # Without the shingles of one place, only the band of that place changes.
    left = found[places != 0]
    whole, part = (sampler.bands(np.unique(s), np.ones(len(np.unique(s)))) for s in (found, left))
    assert (whole != part).tolist() == [True] + [False] * (near_duplicates.BANDS - 1)


def test_frequent_shingles_take_little_memory():
    random = np.random.default_rng(5)
    texts = [np.unique(random.integers(0, 200_000, 200, dtype=np.uint32)) for _ in range(5000)]
    keys, counts = np.unique(np.concatenate(texts), return_counts=True)
    tracemalloc.start()
    found = near_duplicates.frequent_shingles(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == keys[counts >= 3].tolist() and most < 3 * sum(own.nbytes for own in texts)
    assert near_duplicates.frequent_shingles(texts[:1]).tolist() == []


def test_near_copies_in_a_large_family_stay_together(spark):
    # Made-up texts; a third of them are one text with two words changed in each.
    random, rows = np.random.default_rng(2), []
    for i in range(100):
        copy = words(1, 204).split()
        for place in random.choice(np.arange(5, 200, 6), 2, replace=False):
            copy[place] = f"changed{i}"
        rows += [(3 * i, " ".join(copy)), (3 * i + 1, words(1000 + i, 204)), (3 * i + 2, words(2000 + i, 204))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i if i % 3 else 0 for i in range(300)}


def test_near_duplicates_hand_each_text_to_python_once_a_step(spark):
    def python_steps(rows):
        return rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [")

    docs = spark.createDataFrame([(1, "one two"), (2, " \n"), (3, None), (4, "two")], "doc_id long, text string")
    shingled = near_duplicates._shingled(docs)
    assert python_steps(shingled) == 1
    assert sorted(r["doc_id"] for r in shingled.collect()) == [1, 4]
    equal = spark.sparkContext.broadcast(near_duplicates.Weights(np.zeros(0, dtype=np.int64), np.zeros(0)))
    worded = near_duplicates._own_wording(near_duplicates.cut_lineage(shingled), equal)
    assert python_steps(worded) == 2  # one for the weights, one for the shingles of each text
    assert {r["doc_id"]: (r["weight"], r["own"]) for r in worded.collect()} == {1: (1, 1), 4: (1, 1)}


def test_search_equals_brute_force(spark):
    texts = [words(i, 30 + i) for i in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = docs.filter("doc_id < 5").withColumnRenamed("doc_id", "query_id")
    got = {(r["query_id"], r["rank"]): r["score"] for r in search.search(search.build_index(docs), asked, k=3).collect()}
    bags = [(t or "").split() for t in texts]
    mean = sum(map(len, bags)) / len(bags)
    idf = lambda w: np.log(1 + (len(bags) - (n := sum(w in b for b in bags)) + 0.5) / (n + 0.5))
    for q in range(5):
        scores = sorted((sum(idf(w) * b.count(w) * 2.2 / (b.count(w) + 1.2 * (0.25 + 0.75 * len(b) / mean))
                             for w in set(bags[q]) if w in b) for b in bags), reverse=True)
        assert [got.get((q, r), 0) for r in (1, 2, 3)] == pytest.approx(scores[:3])


@pytest.mark.parametrize("common", [0, 40, 1024])
def test_search_sums_only_documents_that_may_be_among_the_best(monkeypatch, common):
    monkeypatch.setattr(search, "COMMON_WORDS", common)
    texts = [search.words(words(i % 290, 200)) for i in range(300)]  # ten texts come twice
    shard = next(search._arrays([pd.DataFrame([search._shard(list(range(300)), texts)])]))
    block = search.QueryBlock(list(range(12)), [np.unique(text) for text in texts[:12]])
    block.idf, block.mean_length = np.linspace(1, 5, len(block.terms)), 200.0
    summed = []

    class Counting(search._Best):
        def add(self, query, ids, scores):
            summed.append(len(ids))
            super().add(query, ids, scores)

    best = Counting(12, 3)
    block.search(shard, best)
    assert sum(summed) <= 12 * 6
    for query, own in enumerate(block.queries):
        scores = np.zeros(300)
        for document, text in enumerate(texts):
            found, counts = np.unique(text, return_counts=True)
            place = block.index.find(found)
            kept = np.isin(place, own)
            scores[document] = (block.idf[place[kept]] * counts[kept] * 2.2 / (counts[kept] + 1.2)).sum()
        expected = np.lexsort((np.arange(300), -scores.round(9)))[:3]
        assert best.ids[query].tolist() == expected.tolist()
        assert best.scores[query] == pytest.approx(scores[expected])


def test_bitmaps_never_count_more_than_the_texts_differ():
    random = np.random.default_rng(3)
    for size in (0, 1, 60, 5000):
        shared, left, right = (random.integers(0, 1 << 32, n, dtype=np.uint32) for n in (size, size // 4, size // 5))
        a, b = np.union1d(shared, left), np.union1d(shared, right)
        unlike = np.bitwise_count((near_duplicates.bitmap(a) ^ near_duplicates.bitmap(b)).view(np.uint64)).sum()
        assert unlike <= len(np.setxor1d(a, b))
