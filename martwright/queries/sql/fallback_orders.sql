-- The subscription orders from which gateway orders take a missing product or user.
SELECT * FROM subscription_orders
