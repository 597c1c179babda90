-- uses: distinct_pages
WITH openings AS (
    SELECT path, count(*)::INT AS pages, count(error) FILTER (place <= 10) > 0 AS broken,
        string_agg(text, chr(10) ORDER BY page) FILTER (place <= 10) AS opening, upper(opening) AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY page) AS place FROM distinct_pages)
    GROUP BY path
)
SELECT file_id, tipo AS tipo_original, download_ok, path, pages IS NOT NULL AS present,
    CASE WHEN NOT broken THEN pages END AS page_count,
    CASE WHEN pages IS NULL THEN 'missing'
         WHEN broken THEN 'error'
         WHEN regexp_matches(t, 'RELA(ÇÃ|CA)O DE VENCEDORES') THEN 'resultado_vencedores'
         WHEN 'RESULTADO' IN t AND regexp_matches(t, 'CPF|CNPJ|ARREMATA') THEN 'resultado_possivel'
         WHEN regexp_matches(t, 'CAT[ÁA]LOGO ATUALIZADO') THEN 'catalogo_atualizado'
         WHEN 'LOTE / CONTRATO' IN t AND 'DESCRIÇÃO' IN t AND 'VALOR' IN t THEN 'catalogo'
         WHEN regexp_matches(t, 'EDITAL|LICITAÇÃO DE JÓIAS|LICITACAO DE JOIAS') THEN 'edital'
         ELSE 'desconhecido' END AS detected_type,
    CASE WHEN NOT broken THEN left(trim(regexp_replace(opening, '[\s\v\x{85}\pZ]+', ' ', 'g')), 3000) ELSE '' END
        AS sample_text
FROM file_manifest LEFT JOIN openings USING (path)
