WITH sales AS (
    SELECT idmutation, left(min(idpar), 2) AS department, min(datemut) AS datemut,
           sum(DISTINCT valeur_fonciere) AS price, count(DISTINCT idpar) AS parcels
    FROM published_mutations
    WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND datemut IS NOT NULL AND valeur_fonciere > 1
    GROUP BY idmutation
),
calendar AS (
    SELECT department,
           unnest(generate_series(date_trunc('month', min(datemut)), max(datemut), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM sales
    GROUP BY department
),
months AS (
    SELECT calendar.*, count(price) AS sales, coalesce(sum(price), 0) AS turnover
    FROM calendar LEFT JOIN sales
      ON sales.department = calendar.department AND date_trunc('month', datemut) = month_start
    GROUP BY ALL
)
SELECT *, (sum(sales) OVER trailing_year)::BIGINT AS sales_12m, sum(turnover) OVER trailing_year AS turnover_12m,
       lag(sales, 12) OVER (PARTITION BY department ORDER BY month_start) AS sales_year_before
FROM months
WINDOW trailing_year AS (PARTITION BY department ORDER BY month_start ROWS 11 PRECEDING)
