SELECT * EXCLUDE (channel) FROM gateway_orders WHERE channel = 'apm'
