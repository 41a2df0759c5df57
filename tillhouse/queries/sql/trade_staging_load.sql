SELECT * FROM sku_info
