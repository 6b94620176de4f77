"""Vertex and edge labels of the property graph.

txout --SPENT--> tx --PRODUCED--> txout --LOCKED_AT--> address
                 tx --MINED_IN--> block --PREVIOUS--> block
"""

VERTEX_LABELS = ("block", "tx", "txout", "address")

# Source and destination vertex labels for each edge label.
EDGE_ENDPOINT_LABELS = {
    "MINED_IN": ("tx", "block"),
    "SPENT": ("txout", "tx"),
    "PRODUCED": ("tx", "txout"),
    "LOCKED_AT": ("txout", "address"),
    "PREVIOUS": ("block", "block"),
}
LABELS = (*VERTEX_LABELS, *EDGE_ENDPOINT_LABELS)

# These edges have arbitrary IDs and are identified by their endpoints.
FREE_ID_LABELS = ("PRODUCED", "LOCKED_AT", "PREVIOUS")

# Graph name recorded in every document. The misspelling matches existing graph files.
GRAPH_NAME = "Bitcion"
