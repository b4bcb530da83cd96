-- Each edition with its number and its neighbours.
SELECT edition_date, row_number() OVER by_date AS edition_no,
       lag(edition_date) OVER by_date AS previous_edition, lead(edition_date) OVER by_date AS next_edition
FROM (SELECT DISTINCT edition_date FROM registry_editions)
WINDOW by_date AS (ORDER BY edition_date)
