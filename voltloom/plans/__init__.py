"""DataFrame plans over the lab's tables, organized by domain.

Each domain has modules of DataFrame transformations, a `queries` module that runs them on a
directory of tables, and a `sql` directory with independent SQL implementations of the same results.
"""
