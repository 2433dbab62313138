"""Job plans: the model graph, bronze landing, the warehouse build and publication."""
