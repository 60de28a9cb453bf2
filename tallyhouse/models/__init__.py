"""Models trained on cleaned sales. Predictive models train on data before a cutoff date and are evaluated on later data."""
