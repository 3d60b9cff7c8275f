"""DataFrame -> DataFrame operators.  None opens a source or starts a query, so the same
function serves a batch table and a streaming DataFrame where Spark allows it."""
