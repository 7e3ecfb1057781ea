"""Writers: the versioned warehouse store, the clustered fact layout and
the JDBC export."""
