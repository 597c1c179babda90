WITH found AS (
    SELECT row_no, data_fim,
        [try_strptime(coalesce(nullif(regexp_extract(t, '\d{4}-\d\d-\d\d'), ''), regexp_extract(t, '\d\d/\d\d/\d{4}')),
                      ['%Y-%m-%d', '%d/%m/%Y'])::DATE
         FOR t IN [data_inicio, data_fim, data_de_lance, data_resultado]] AS dates
    FROM listings
)
SELECT row_no, dates[1] AS data_inicio_norm, dates[2] AS data_fim_norm, dates[3] AS data_de_lance_norm,
    dates[4] AS data_resultado_norm,
    CASE WHEN regexp_matches(data_fim, '\d\d/\d\d/\d{4}')
         THEN try_strptime(regexp_extract(data_fim, '\d\d/\d\d/\d{4}'), '%d/%m/%Y')::DATE
         ELSE dates[2] END AS data_fim_day_first
FROM found
