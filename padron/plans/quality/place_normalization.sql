WITH typed AS (SELECT row_id, FOLD[comuna] AS written, FOLD[region] AS stated_region FROM registro),
official AS (SELECT comuna_id, FOLD[comuna] AS listed, FOLD[region] AS listed_region FROM comunas),
-- DuckDB's levenshtein counts bytes, so one edit of a code point is spelled out.
near_names AS (
    SELECT DISTINCT written, listed
    FROM (
        SELECT written, listed, unnest(generate_series(1, length(written) + 1)) AS i
        FROM (SELECT DISTINCT written FROM typed) JOIN official ON levenshtein(written, listed) <= 4
    )
    WHERE left(written, i - 1) = left(listed, i - 1) AND (
        substr(written, i + 1) IN (substr(listed, i), substr(listed, i + 1))
        OR substr(written, i) = substr(listed, i + 1)
    )
),
candidates AS (
    SELECT *, written = listed AS is_exact
    FROM typed JOIN near_names USING (written) JOIN official USING (listed)
    QUALIFY is_exact = bool_or(is_exact) OVER (PARTITION BY row_id)
),
kept AS (
    FROM candidates QUALIFY count(*) OVER (PARTITION BY row_id) = 1 OR stated_region = listed_region
),
chosen AS (FROM kept QUALIFY count(*) OVER (PARTITION BY row_id) = 1)
SELECT row_id,
    CASE
        WHEN t.written IS NULL THEN 'missing'
        WHEN row_id NOT IN (SELECT row_id FROM candidates) THEN 'unknown'
        WHEN is_exact THEN 'exact'
        WHEN NOT is_exact THEN 'near'
        ELSE 'ambiguous'
    END AS outcome,
    comuna_id,
    (t.stated_region <> listed_region) IS TRUE AS region_conflict
FROM typed t LEFT JOIN chosen USING (row_id)
