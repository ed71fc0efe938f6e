"""Composed jobs: the costing run, its published layers and the reports over them."""
