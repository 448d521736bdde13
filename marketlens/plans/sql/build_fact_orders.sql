{fact_orders}
