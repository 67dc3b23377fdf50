"""DataFrame-to-DataFrame transformations, independent of input sources and output sinks."""
