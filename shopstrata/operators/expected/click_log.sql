SELECT * FROM bronze_clickstream
