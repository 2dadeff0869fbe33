"""Chargeback of a cloud provider's capacity costs to the workspaces and items that incur them."""
