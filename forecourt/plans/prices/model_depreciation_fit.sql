SELECT make_name, model_name, count(*) AS car_count, max(year) AS newest_year,
       exp(-regr_slope(ln(price), year)) AS yearly_retention,
       exp(regr_intercept(ln(price), year) + regr_slope(ln(price), year) * max(year)) AS newest_price
FROM price_cars WHERE year BETWEEN 1950 AND 2030 AND price > 0
GROUP BY make_name, model_name HAVING count(*) >= 10 AND count(DISTINCT year) >= 2
