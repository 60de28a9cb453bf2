"""Analytical reports: cubes, trends, products, customers and bounded-error estimates."""
