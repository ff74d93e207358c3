SELECT country, first(country) OVER (PARTITION BY lower(country) ORDER BY count(*) DESC, country) AS usual_spelling,
       count(*) AS line_count, sum(amount)::DOUBLE AS revenue
FROM {{history_lines}}
GROUP BY country
QUALIFY country <> usual_spelling
