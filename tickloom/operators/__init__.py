"""DataFrame building blocks shared by the batch jobs, the streams and the models."""
