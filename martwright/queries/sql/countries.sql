-- Two-letter country codes by lower-cased three-letter code.
SELECT lower(term) AS alpha3, first(meaning ORDER BY entry_id) AS alpha2
FROM ref_mappings
WHERE kind = 'country'
GROUP BY ALL
