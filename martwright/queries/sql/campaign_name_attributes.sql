WITH named AS (
    SELECT campaign_name, lower(campaign_name) AS name, string_split(name, '@') AS pieces
    FROM (SELECT campaign_name FROM feed_ad_reports UNION SELECT metrics.campaign_name FROM video_ad_reports)
    WHERE campaign_name IS NOT NULL
), tags AS (
    SELECT campaign_name, suffix, place,
           substr(left(pieces[place], -length(suffix)), CASE WHEN place = 1 THEN 1 ELSE 2 END) AS value
    FROM named, unnest(range(1, len(pieces))) p(place), unnest(['_l', '_f', '_m', '_bo', '_pg']) s(suffix)
    WHERE ends_with(pieces[place], suffix) AND value <> ''
), tagged AS (
    SELECT campaign_name,
           arg_min(value, place) FILTER (suffix = '_l') AS l,
           arg_min(value, place) FILTER (suffix = '_f') AS f,
           arg_min(value, place) FILTER (suffix = '_m') AS manager,
           arg_min(value, place) FILTER (suffix = '_bo') AS budget_optimisation,
           arg_min(value, place) FILTER (suffix = '_pg') AS campaign_goal
    FROM tags
    GROUP BY ALL
)
SELECT campaign_name,
       CASE WHEN contains(name, 'dlo') THEN 'dlo'
            WHEN regexp_matches(name, 'spanish|spain|_es_') THEN 'es'
            WHEN regexp_matches(name, 'french|_fr_') THEN 'fr'
            WHEN regexp_matches(name, 'german|_de_') THEN 'de'
            WHEN contains(name, 'turkiye') THEN 'tr'
            WHEN contains(name, 'polish') THEN 'pl'
            WHEN contains(name, 'japanese') THEN 'jp'
            ELSE coalesce(l, 'en') END AS locale,
       coalesce(f, (SELECT first(meaning ORDER BY entry_id) FROM ref_mappings
                    WHERE kind = 'funnel_rule' AND contains(name, term))) AS funnel,
       manager, budget_optimisation, campaign_goal
FROM named
LEFT JOIN tagged USING (campaign_name)
