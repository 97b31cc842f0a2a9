-- uses: geo_zip
-- Every seller with state, zip prefix and the prefix's centroid.
SELECT s.seller_id, s.seller_state, s.seller_zip_code_prefix AS zip, g.lat, g.lng
FROM sellers s LEFT JOIN geo_zip g ON s.seller_zip_code_prefix = g.zip
