-- DuckDB: the corners of each lab's ROC curve.
WITH readings AS (
    SELECT DISTINCT screenings.*, diagnosis
    FROM screenings JOIN biopsies USING (biopsy_id)
    WHERE lab IS NOT NULL AND diagnosis IN (0, 1)
),
steps AS (
    SELECT lab, benign_score AS threshold, sum(diagnosis) AS pos, sum(1 - diagnosis) AS neg
    FROM readings
    WHERE isfinite(benign_score)
    GROUP BY ALL
),
corners AS (
    SELECT
        lab,
        threshold,
        sum(neg) OVER falling / sum(neg) OVER own AS fpr,
        sum(pos) OVER falling / sum(pos) OVER own AS tpr
    FROM steps
    WINDOW own AS (PARTITION BY lab), falling AS (PARTITION BY lab ORDER BY threshold DESC)
    QUALIFY sum(pos) OVER own > 0 AND sum(neg) OVER own > 0 AND (
        row_number() OVER falling = 1
        OR lead(pos) OVER falling IS DISTINCT FROM pos
        OR lead(neg) OVER falling IS DISTINCT FROM neg
    )
)
SELECT lab, row_number() OVER (PARTITION BY lab ORDER BY threshold DESC) AS point, threshold, fpr, tpr FROM corners
UNION ALL
SELECT DISTINCT lab, 0, NULL, 0, 0 FROM corners
