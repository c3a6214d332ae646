"""stowage: load operational tables into an analytics warehouse and keep its metadata in order.

The library is organised by what each layer does:

* ``sources``   read operational tables, dictionary text and streams with declared schemas;
* ``functions`` column expressions shared by the jobs (timestamps, coordinates, paths, text);
* ``operators`` reusable DataFrame operators (ordered neighbours, top-k, merge, graph components);
* ``sinks``     warehouse tables, appends, exports and copy-on-write merges;
* ``plans``     the batch jobs: loads, device, card and retail analytics, dictionary, catalog;
* ``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
