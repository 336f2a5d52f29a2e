"""End-to-end report plans and the batch jobs that run them."""
