"""Load input tables from a data directory as the DataFrames and domain objects used by jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seedcast.models.linear import LinearModel, load_linear_models
from seedcast.models.network import Network, load_networks
from seedcast.operators import genotypes
from seedcast.operators.dictionary import TraitDictionary
from seedcast.operators.panel import Panel
from seedcast.operators.scoring import Predictor
from seedcast.operators.traits import TraitRoles
from seedcast.operators.vcf import VcfFiles
from seedcast.sources.tables import read_table
from seedcast.storage.workspace import together


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def vcf(self) -> VcfFiles:
        return VcfFiles.index(self.table("vcf_lines"))

    def panel(self) -> Panel:
        return Panel.from_table(self.table("marker_panel"))

    def records(self) -> DataFrame:
        return self.table("phenotypes")

    def roles(self) -> TraitRoles:
        return TraitRoles.from_table(self.table("trait_roles"))

    def dictionary(self) -> TraitDictionary:
        """Load the trait dictionary for the pretrained models."""
        return TraitDictionary.from_table(self.table("model_traits"))

    def linear_models(self) -> dict[str, LinearModel]:
        return load_linear_models(self.table("linear_models"))

    def networks(self) -> tuple[dict[str, Network], dict[str, str]]:
        """Return the pretrained networks compatible with the model input, and validation errors for the rest."""
        return load_networks(self.table("net_layers"))

    def predictor(self) -> Predictor:
        return Predictor(*together(self.spark, self.linear_models, self.dictionary))

    def vcf_and_panel(self) -> tuple[VcfFiles, Panel]:
        return tuple(together(self.spark, self.vcf, self.panel))

    def vcf_and_predictor(self) -> tuple[VcfFiles, Predictor]:
        return tuple(together(self.spark, self.vcf, self.predictor))

    def cohort(self) -> DataFrame:
        return genotypes.cohort(*self.vcf_and_panel())

    def for_training(
        self, role: str | None = None
    ) -> tuple[VcfFiles, Panel, DataFrame, TraitRoles]:
        """Load the training inputs: genotypes, marker panel, phenotypes and traits (filtered by `role` if given)."""
        vcf, panel, phenotypes, roles = together(
            self.spark, self.vcf, self.panel, self.records, self.roles
        )
        return vcf, panel, phenotypes, roles.only(role)
