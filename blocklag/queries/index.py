"""Registry of all predefined queries, keyed by name."""

import inspect

from blocklag.queries import (
    estimates,
    graphs,
    inputs,
    predictions,
    published,
    store,
    streams,
    studies,
    weekly,
)

QUERIES = {
    name: function
    for module in (
        weekly,
        published,
        inputs,
        store,
        studies,
        graphs,
        estimates,
        predictions,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
