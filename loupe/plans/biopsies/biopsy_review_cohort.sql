-- DuckDB: the biopsies that some screening calls malignant.
SELECT * FROM biopsies WHERE biopsy_id IN (SELECT biopsy_id FROM screenings WHERE verdict = 0)
