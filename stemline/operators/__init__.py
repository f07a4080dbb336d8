"""DataFrame operators: records, keyed tables, generation, offsets, profiles, features, models, metrics."""
