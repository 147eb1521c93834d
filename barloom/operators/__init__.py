"""DataFrame-in, DataFrame-out operators. They do not read from paths or publish outputs."""
