"""Dashboard queries as lazy plans over cleaned sales: filters, views, pages, saved views and request logs."""
