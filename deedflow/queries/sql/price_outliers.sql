WITH deals AS (
    SELECT DISTINCT left(idpar, 2) AS department, typologie, idmutation, valeur_fonciere
    FROM published_mutations
    WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND typologie IS NOT NULL AND valeur_fonciere IS NOT NULL
),
markets AS (
    SELECT department, typologie, median(valeur_fonciere::DECIMAL(18, 3)) AS usual, count(*) AS group_deals
    FROM deals
    GROUP BY ALL
)
SELECT deals.*,
       CASE WHEN 20 * valeur_fonciere < usual THEN 'low' WHEN valeur_fonciere > 20 * usual THEN 'high' END AS direction,
       usual::DOUBLE AS median_price, group_deals
FROM deals JOIN markets USING (department, typologie)
WHERE group_deals >= 10 AND direction IS NOT NULL
