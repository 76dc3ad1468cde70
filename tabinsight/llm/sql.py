"""Text queries that can be expressed entirely in DuckDB SQL."""

from tabinsight.llm.boilerplate import BOILERPLATE_RATIO

DOCUMENTS_WITHOUT_BOILERPLATE = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM (
        SELECT doc_id, source, md5(coalesce(text, '')) AS page, text IS NULL AS is_null,
               unnest(string_split(coalesce(text, ''), chr(10))) AS line,
               generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
        FROM documents
    )
),
sites AS (SELECT source AS site, count(DISTINCT page) AS site_pages FROM lines GROUP BY ALL),
dropped AS (
    SELECT site, trimmed AS boilerplate FROM lines JOIN sites ON site IS NOT DISTINCT FROM source WHERE trimmed <> ''
    GROUP BY site, trimmed, site_pages
    HAVING count(DISTINCT page) > 1 AND count(DISTINCT page) / site_pages > {BOILERPLATE_RATIO}
)
SELECT doc_id, source,
       CASE WHEN NOT is_null THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate IS NULL), '')
       END AS text,
       count(*) FILTER (trimmed <> '') AS n_lines, count(boilerplate) AS n_dropped
FROM lines LEFT JOIN dropped ON site IS NOT DISTINCT FROM source AND boilerplate = trimmed
GROUP BY doc_id, source, is_null"""
