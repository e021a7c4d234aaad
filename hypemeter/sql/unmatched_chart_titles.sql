SELECT title, count(*) AS n_rows, list_sort(list(DISTINCT chart)) AS charts, min(day) AS first_day, max(day) AS last_day
FROM charts_v WHERE title NOT IN (SELECT term FROM dictionary_v) GROUP BY title;
