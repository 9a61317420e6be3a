SELECT DISTINCT * FROM bronze_clickstream
