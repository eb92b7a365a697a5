-- The distinct rows of geolocation, cleaned.
SELECT
    clean_text(geolocation_zip_code_prefix) AS geolocation_zip_code_prefix,
    coalesce(geolocation_lat, median(geolocation_lat) OVER ()) AS geolocation_lat,
    coalesce(geolocation_lng, median(geolocation_lng) OVER ()) AS geolocation_lng,
    clean_text(geolocation_city) AS geolocation_city,
    clean_text(geolocation_state) AS geolocation_state
FROM (
    SELECT DISTINCT * REPLACE (
        nan_to_null(geolocation_lat) AS geolocation_lat,
        nan_to_null(geolocation_lng) AS geolocation_lng
    )
    FROM geolocation
)
