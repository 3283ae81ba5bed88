"""Raw inputs: declared schemas, readers and decoders of captured records."""
