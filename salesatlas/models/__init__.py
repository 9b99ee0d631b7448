"""Models trained on sales data: demand, categories, customer segments and recommendations."""
