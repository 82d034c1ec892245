"""DataFrame-to-DataFrame transformations. Some use scratch tables, but none reads or writes a warehouse."""
