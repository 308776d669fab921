"""Writers for warehouse tables and result exports."""
