SELECT md5(seller_id) AS seller_key, COLUMNS('^seller_') FROM stg_sellers
