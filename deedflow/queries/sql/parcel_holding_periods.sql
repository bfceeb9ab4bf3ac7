WITH purchases AS (
    SELECT idpar, idmutation, min(datemut) AS valid_from, max(valeur_fonciere) AS price
    FROM published_mutations
    WHERE vendu AND idpar IS NOT NULL AND idmutation IS NOT NULL AND datemut IS NOT NULL
    GROUP BY ALL
)
SELECT idpar, idmutation, (row_number() OVER history)::INTEGER AS sale_number, valid_from,
       lead(valid_from) OVER history AS valid_to, price, lead(price) OVER history AS resale_price,
       (valid_to - valid_from)::INTEGER AS days_held, valid_to IS NULL AS is_current
FROM purchases
WINDOW history AS (PARTITION BY idpar ORDER BY valid_from, idmutation)
