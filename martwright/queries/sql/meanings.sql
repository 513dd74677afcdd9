-- The entry that counts for each kind and term.
SELECT kind, term, meaning
FROM ref_mappings
QUALIFY row_number() OVER (PARTITION BY kind, term ORDER BY entry_id) = 1
