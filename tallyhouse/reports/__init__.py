"""Reports over typed orders, products and inventory, implemented as DataFrame transformations."""
