"""Analytical queries over the data products for managers, finance and funders."""
