"""DataFrame operators over parsed events; each works in batch and, where it
is stateless or a windowed aggregate, on a stream as well."""
