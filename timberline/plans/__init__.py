"""The jobs' plans, each a DataFrame-to-DataFrame function, with reference SQL beside them."""
