-- uses: build_current_lots
SELECT count(*) AS total, count(uf || cidade || data_inicio_norm) AS with_uf_city_date FROM build_current_lots
