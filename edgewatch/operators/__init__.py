"""DataFrame -> DataFrame operators: traffic features, labelling, batches, datasets, evaluation,
models, firewall logs and load-test objectives."""
