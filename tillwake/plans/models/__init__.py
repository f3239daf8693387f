"""Statistical models of customers, payments and demand."""
