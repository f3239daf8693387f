"""Business reports on revenue, orders, payments, products and customers."""
