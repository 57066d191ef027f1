SELECT *, count(*) AS copies FROM visits GROUP BY ALL
