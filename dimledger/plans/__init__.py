"""Load plans: the steps that load a batch, or a backlog of batches, into a stored table."""
