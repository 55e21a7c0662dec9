-- Trusted players per comparison category.
-- uses: comparison_mart
SELECT category, count(*) AS n_players FROM comparison_mart GROUP BY category
