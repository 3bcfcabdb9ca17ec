"""Market basket analysis: pairs, association rules, bundles, co-purchase graph and similarity.

A *basket* consists of the catalogue products on the lines of one order id, regardless of quantity
or order status.
"""
