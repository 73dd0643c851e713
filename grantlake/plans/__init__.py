"""Job plans: compositions of operators into warehouse builds and report runs."""
