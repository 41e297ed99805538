-- Requested cities matched to gazetteer towns by normal form (NFC, stripped, lower-cased).
WITH g AS (
    SELECT lower(trim(nfc_normalize(town))) AS normal_city, count(*) AS matches, min(place_id) AS place_id
    FROM gazetteer GROUP BY 1
)
SELECT r.request_id, lower(trim(nfc_normalize(r.city))) AS normal_city,
       CAST(coalesce(g.matches, 0) AS INTEGER) AS matches, g.place_id
FROM city_requests r LEFT JOIN g ON g.normal_city = lower(trim(nfc_normalize(r.city))) AND g.normal_city <> ''
WHERE r.city IS NOT NULL
