SELECT * FROM order_feed
