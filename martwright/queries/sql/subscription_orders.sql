SELECT * EXCLUDE (channel) FROM web_order_states WHERE channel = 'subscription'
