-- Normal town names that denote several places in one country.
SELECT country, lower(trim(nfc_normalize(town))) AS normal_town, count(*) AS places,
       list(place_id ORDER BY place_id) AS place_ids, count(DISTINCT town) AS spellings
FROM gazetteer GROUP BY 1, 2 HAVING count(*) >= 2
