"""Models and reports of the ads, claims and social-ads jobs."""
