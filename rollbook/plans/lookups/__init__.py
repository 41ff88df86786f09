"""Student lookups and views, and the data layouts that speed them up."""
