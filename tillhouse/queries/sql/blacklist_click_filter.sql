SELECT msg_id, click_date, province, city, user_id, ad_id FROM accepted_clicks
