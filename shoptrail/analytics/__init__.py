"""Reports on revenue, activity, funnels, customers and prices."""
