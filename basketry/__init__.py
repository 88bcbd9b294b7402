"""basketry: retail sales analytics and product recommendation on Spark.

The library cleans and loads invoice lines, builds the customer and product marts
(RFM, lifetime value, repeat purchase rate, monthly trends), derives interaction
and text features, and trains, evaluates and serves implicit-feedback and hybrid
recommenders. Every operator is a ``DataFrame -> DataFrame`` function, so Catalyst
plans the whole job; Python runs only inside Arrow-batched numeric kernels.
"""

__version__ = "0.1.0"
