"""Reports on visits, audiences, revenue, fulfilment and products."""
